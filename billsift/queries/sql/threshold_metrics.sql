SELECT * FROM {{threshold_sweep}} WHERE threshold = 0.90
