-- Products per category of the part catalog.
SELECT p_type AS category, COUNT(DISTINCT p_partkey) AS products FROM part GROUP BY p_type
