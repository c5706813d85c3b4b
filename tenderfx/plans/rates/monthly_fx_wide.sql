PIVOT ${download_rates}
ON currency IN (
    'GHS' AS ghs, 'KES' AS kes, 'NGN' AS ngn, 'RWF' AS rwf, 'UGX' AS ugx, 'ZAR' AS zar, 'ZMW' AS zmw
)
USING max(rate_units_per_usd)
GROUP BY date
