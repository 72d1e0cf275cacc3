-- Provider dimension as stored.
SELECT provider_id, tax_id, provider_name, state, city, legal_type, category_name AS category FROM providers
