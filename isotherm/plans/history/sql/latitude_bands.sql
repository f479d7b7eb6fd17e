-- Each band with the latitudes that belong to it, from south (included) to north (excluded).
SELECT south::DOUBLE AS south, north::DOUBLE AS north, latitude_band
FROM (VALUES
    ('60', 'inf', 'Arctic (60°+)'),
    ('30', '60', 'Northern Temperate (30-60°)'),
    ('0', '30', 'Tropical North (0-30°)'),
    ('-30', '0', 'Tropical South (0-30°)'),
    ('-60', '-30', 'Southern Temperate (30-60°)'),
    ('-inf', '-60', 'Antarctic (60°-)')
) AS bands (south, north, latitude_band)
