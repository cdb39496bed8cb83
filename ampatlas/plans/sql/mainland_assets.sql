SELECT * FROM assign_territory JOIN asset_registry USING (asset_id) WHERE trim(nuts_1, ' ') = 'Continente'
