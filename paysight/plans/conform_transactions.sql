-- Payments (one per id) with their sorted violations: overlong text columns and unknown wallets.
WITH p AS (SELECT DISTINCT * FROM wallet_transactions),
v AS (
  SELECT transaction_id, list_sort(list_distinct(list_filter([
    CASE WHEN length(transaction_type) > 30 THEN 'transaction_type_too_long' END,
    CASE WHEN length(currency) > 10 THEN 'currency_too_long' END,
    CASE WHEN length(transaction_status) > 20 THEN 'transaction_status_too_long' END,
    CASE WHEN length(merchant_category) > 50 THEN 'merchant_category_too_long' END,
    CASE WHEN length(device_type) > 20 THEN 'device_type_too_long' END,
    CASE WHEN length(ip_address) > 50 THEN 'ip_address_too_long' END,
    CASE WHEN length(country_code) > 5 THEN 'country_code_too_long' END,
    CASE WHEN sender_wallet_id IS NOT NULL AND sender_wallet_id NOT IN (SELECT wallet_id FROM wallets WHERE wallet_id IS NOT NULL) THEN 'unknown_sender_wallet' END,
    CASE WHEN receiver_wallet_id IS NOT NULL AND receiver_wallet_id NOT IN (SELECT wallet_id FROM wallets WHERE wallet_id IS NOT NULL) THEN 'unknown_receiver_wallet' END
  ], lambda x: x IS NOT NULL))) AS violations
  FROM p
)
SELECT transaction_id, violations FROM v WHERE len(violations) > 0
