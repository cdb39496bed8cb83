-- The registry's coordinates in EPSG:3763, with the constants of the series worked out for GRS80.
WITH angles AS (
    SELECT asset_id, radians(latitude) AS phi, radians(longitude + 8.133108333333334) AS lam,
           sinh(0.08181919104281579 * atanh(0.08181919104281579 * sin(phi))) AS sigma,
           tan(phi) * sqrt(1 + sigma ^ 2) - sigma * sqrt(1 + tan(phi) ^ 2) AS tau,
           atan2(tau, cos(lam)) AS xi, asinh(sin(lam) / sqrt(tau ^ 2 + cos(lam) ^ 2)) AS eta,
           [8.3773182472855138e-04, 7.6085278481495e-07, 1.1976455209e-09,
            2.42917065e-12, 5.711758e-15, 1.49112e-17] AS alpha
    FROM asset_registry
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 50
)
SELECT asset_id,
       6367449.145771048e0 * (eta + list_sum([a * cos(2 * j * xi) * sinh(2 * j * eta) FOR a, j IN alpha])) AS x,
       6367449.145771048e0 * (xi + list_sum([a * sin(2 * j * xi) * cosh(2 * j * eta) FOR a, j IN alpha]))
           - 4392695.272858025e0 AS y
FROM angles
