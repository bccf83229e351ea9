-- The rows of `blended`, rounded. printf works on a double's exact value, which round() does not.
SELECT * EXCLUDE (decay_days) REPLACE (
    printf('%.4f', id_sim)::DOUBLE AS id_sim,
    printf('%.4f', name_sim)::DOUBLE AS name_sim,
    printf('%.4f', date_sim)::DOUBLE AS date_sim,
    printf('%.4f', confidence)::DOUBLE AS confidence
)
FROM blended
