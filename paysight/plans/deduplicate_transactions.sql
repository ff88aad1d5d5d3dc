-- One row per transaction id, all twelve columns unchanged.
SELECT DISTINCT transaction_id, sender_wallet_id, receiver_wallet_id, transaction_type, amount, currency, transaction_date,
       transaction_status, merchant_category, device_type, ip_address, country_code
FROM wallet_transactions
