SELECT download_id, quote_date,
    CASE WHEN ends_with(label, ' Close') THEN left(label, -6)
         WHEN left(label, 6) IN ('Close_', 'Close-', 'Close ') THEN label[7:] END AS ticker,
    cell AS close_rate
FROM ${panel_cells}
WHERE NOT is_nested AND ends_with(ticker, '=X') AND NOT contains(ticker, ' ')
