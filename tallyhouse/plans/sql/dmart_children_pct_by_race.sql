-- Whole-number arithmetic keeps the rounding exact.
SELECT race,
    ((20000 * count(*) FILTER (age < 16) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(27, 2)
        AS child_percentage
FROM persons
GROUP BY race
