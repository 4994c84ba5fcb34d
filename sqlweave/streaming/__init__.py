"""Message and text streams: Kafka and socket sources, sinks with their own checkpoints, and
stateless relay, enrichment, tail and archive jobs."""
