SELECT * FROM {{job_detect}} WHERE confidence >= 0.70 AND confidence < 0.90
