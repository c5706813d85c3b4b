-- The number in the text named cell.
list_filter(
    [TRY_CAST(regexp_extract(
        regexp_replace(cell, '[^0-9eE+.-]', '', 'g'),
        '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'
    ) AS DOUBLE)],
    lambda number: isfinite(number)
)[1]
