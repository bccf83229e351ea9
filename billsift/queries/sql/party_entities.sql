WITH edges AS (SELECT party_id_a AS a, party_id_b AS b FROM {{twin_profiles}}),
members AS (
    SELECT party_id, coalesce(component, party_id) AS entity_id,
        (SELECT count(*) FROM invoices WHERE invoices.party_id = parties.party_id) AS n_invoices
    FROM parties LEFT JOIN {{components}} ON id = party_id
)
SELECT party_id, entity_id, count(*) OVER entity AS n_profiles, (sum(n_invoices) OVER entity)::BIGINT AS entity_invoices
FROM members
WINDOW entity AS (PARTITION BY entity_id)
