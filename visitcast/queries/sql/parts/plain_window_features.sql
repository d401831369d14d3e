-- The window's features without purchase history and custom flags.
SELECT * EXCLUDE (bounces, time_on_site, transactionrevenue, products_array, create_account, clicks_join)
FROM {{window_features}}
