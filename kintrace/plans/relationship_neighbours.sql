WITH r AS (
    SELECT DISTINCT r.site, r.person_a, r.person_b, r.relationship, t.value AS a_is_to_b, t.value_b AS b_is_to_a
    FROM relationship r
    LEFT JOIN site_meta t ON t.kind = 'relationship_type' AND t.site = r.site AND t.ref_id = r.relationship
)
SELECT site, person_b AS person_id, person_a AS neighbour_id, relationship, a_is_to_b AS label FROM r
UNION
SELECT site, person_a AS person_id, person_b AS neighbour_id, relationship, b_is_to_a AS label FROM r
