SELECT DISTINCT currency, month FROM ${complete_keys}
