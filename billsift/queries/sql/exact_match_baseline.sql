SELECT n_true_pairs, exact_flagged, exact_true_positives, exact_precision, exact_recall FROM {{job_grade}}
