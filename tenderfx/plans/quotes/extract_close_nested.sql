SELECT download_id, quote_date, header_ticker AS ticker, cell AS close_rate
FROM ${panel_cells}
WHERE label = 'Close' AND header_ticker IS NOT NULL
