PIVOT ${sort_rates}
ON currency IN (
    SELECT currency FROM ${sort_rates}
    GROUP BY currency
    ORDER BY list_position(['GHS', 'KES', 'NGN', 'RWF', 'UGX', 'ZAR', 'ZMW', 'USD'], currency)
        NULLS LAST, currency
)
USING max(rate_units_per_usd)
GROUP BY month
