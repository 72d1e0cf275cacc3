-- Per specialty and procedure: each provider's mean rate and its distance from the specialty's median.
WITH s AS (SELECT DISTINCT provider_id, UPPER(TRIM(specialty)) AS specialty FROM active_specialties),
r AS (
  SELECT s.specialty, p.procedure_code, p.provider_id, p.provider_rate,
    ROW_NUMBER() OVER (PARTITION BY s.specialty, p.procedure_code ORDER BY p.provider_rate, p.provider_id) AS place,
    COUNT(*) OVER (PARTITION BY s.specialty, p.procedure_code) AS providers
  FROM provider_rates p JOIN s ON s.provider_id = p.provider_id
),
m AS (
  SELECT specialty, procedure_code, CAST((MIN(provider_rate) + MAX(provider_rate)) * 0.5 AS DECIMAL(20,7)) AS network_median
  FROM r WHERE place IN ((providers + 1) // 2, providers // 2 + 1) GROUP BY specialty, procedure_code
)
SELECT r.specialty, r.procedure_code, r.provider_id, r.provider_rate, m.network_median,
  CAST(r.provider_rate - m.network_median AS DECIMAL(20,7)) AS gap, r.providers
FROM r JOIN m ON m.specialty = r.specialty AND m.procedure_code IS NOT DISTINCT FROM r.procedure_code
