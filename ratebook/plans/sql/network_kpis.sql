-- Dashboard card per procedure.
WITH pm AS (SELECT procedure_code, provider_id, CAST(SUM(rate) AS DOUBLE) / COUNT(*) AS m FROM resolved_rates GROUP BY procedure_code, provider_id), st AS (SELECT procedure_code, COUNT(*) AS providers, MIN(m) AS mn, AVG(m) AS mean, MEDIAN(m) AS med, MAX(m) AS mx FROM pm GROUP BY procedure_code),
lo AS (SELECT pm.procedure_code, MIN(p.provider_name) AS name FROM pm
  JOIN st ON st.procedure_code IS NOT DISTINCT FROM pm.procedure_code AND pm.m = st.mn
  LEFT JOIN providers p ON p.provider_id = pm.provider_id GROUP BY pm.procedure_code),
hi AS (SELECT pm.procedure_code, MIN(p.provider_name) AS name FROM pm
  JOIN st ON st.procedure_code IS NOT DISTINCT FROM pm.procedure_code AND pm.m = st.mx
  LEFT JOIN providers p ON p.provider_id = pm.provider_id GROUP BY pm.procedure_code),
ab AS (SELECT pm.procedure_code, COUNT(*) FILTER (WHERE pm.m > st.mean + 1e-9 * abs(st.mean)) AS n
  FROM pm JOIN st ON st.procedure_code IS NOT DISTINCT FROM pm.procedure_code GROUP BY pm.procedure_code)
SELECT st.procedure_code, st.providers, st.mn AS network_min, st.mean AS network_mean,
  st.med AS network_median, st.mx AS network_max, ab.n AS above_mean,
  lo.name AS lowest_provider, hi.name AS highest_provider
FROM st
JOIN ab ON ab.procedure_code IS NOT DISTINCT FROM st.procedure_code
JOIN lo ON lo.procedure_code IS NOT DISTINCT FROM st.procedure_code
JOIN hi ON hi.procedure_code IS NOT DISTINCT FROM st.procedure_code
