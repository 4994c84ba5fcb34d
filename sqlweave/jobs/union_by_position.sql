SELECT * FROM behaviour_summary UNION ALL SELECT * FROM behaviour_staged
