-- Label of each career stage name.
SELECT n.occupation_name, (SELECT label FROM occupation o WHERE o.name = n.occupation_name) AS occupation_label
FROM (VALUES ('doctor t1'), ('doctor t2'), ('doctor t3'), ('doctor t4'), ('doctor t5'), ('doctor t6'), ('specialist')) AS n(occupation_name)
