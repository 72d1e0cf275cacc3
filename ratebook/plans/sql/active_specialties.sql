-- Current clinical specialties of each eligible provider.
SELECT DISTINCT s.provider_id, s.specialty
FROM provider_specialties s JOIN providers p ON p.provider_id = s.provider_id
WHERE p.accredited_at IS NOT NULL AND (p.deaccredited_at IS NULL OR p.deaccredited_at > TIMESTAMP '2024-11-15 12:00:00')
  AND (p.blocked_at IS NULL OR p.blocked_at > TIMESTAMP '2024-11-15 12:00:00') AND p.category IN (1, 2, 3, 16)
  AND NOT EXISTS (SELECT 1 FROM provider_holds h WHERE h.provider_id = p.provider_id AND h.hold_kind = 'LEAVE' AND (h.valid_to IS NULL OR h.valid_to >= TIMESTAMP '2024-11-15 12:00:00'))
  AND s.valid_from IS NOT NULL AND (s.valid_to IS NULL OR s.valid_to > TIMESTAMP '2024-11-15 12:00:00')
  AND s.specialty IS NOT NULL
  AND upper(rtrim(s.specialty)) NOT IN ('MAT/MED -  MATERIAIS E MEDICAMENTOS', 'HOSPITAL',
    'MATERNIDADE', 'SAUDE EM CASA', 'TERAPIA INTENSIVA', 'MEDICINA INTENSIVA',
    'ALIMENTACAO PARENTERAL E ENTERAL', 'VACINAS')
