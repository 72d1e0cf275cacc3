-- Which providers pass each pricing and billing eligibility policy at 2024-11-15 12:00:00.
WITH f AS (
  SELECT p.*,
    COALESCE(p.category IN (1, 2, 3, 16), false) AS priced_category,
    EXISTS (SELECT 1 FROM provider_holds h WHERE h.provider_id = p.provider_id AND h.hold_kind = 'LEAVE'
            AND (h.valid_to IS NULL OR h.valid_to >= TIMESTAMP '2024-11-15 12:00:00')) AS on_leave,
    EXISTS (SELECT 1 FROM provider_holds h WHERE h.provider_id = p.provider_id AND h.hold_kind = 'PROCESS'
            AND h.process_type = 'D' AND h.valid_from < TIMESTAMP '2024-11-15 12:00:00'
            AND (h.valid_to IS NULL OR h.valid_to >= TIMESTAMP '2024-11-15 12:00:00')) AS terminated,
    (p.deaccredited_at IS NULL OR p.deaccredited_at > TIMESTAMP '2024-11-15 12:00:00') AS still_accredited,
    (p.blocked_at IS NULL OR p.blocked_at > TIMESTAMP '2024-11-15 12:00:00') AS not_blocked
  FROM providers p
)
SELECT provider_id,
  accredited_at IS NOT NULL AND priced_category AS tier1,
  still_accredited AND priced_category AND NOT on_leave AND NOT terminated AS tier3,
  accredited_at IS NOT NULL AND priced_category AND still_accredited AND not_blocked AND NOT on_leave AS specialties,
  COALESCE(accredited_at <= TIMESTAMP '2024-11-15 12:00:00', false) AND still_accredited AND not_blocked
    AND priced_category AND NOT on_leave AS tier5,
  COALESCE(provider_type <> 21, false) AND COALESCE(category IN (1, 2, 3), false) AND NOT on_leave AND NOT terminated AS billing
FROM f
