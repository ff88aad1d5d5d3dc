WITH checks AS (
    SELECT 'users' AS table_name, user_id AS record_id, [
        CASE WHEN length(username) > 100 THEN 'username_too_long' END, CASE WHEN length(email) > 150 THEN 'email_too_long' END,
        CASE WHEN length(phone_number) > 20 THEN 'phone_number_too_long' END, CASE WHEN length(country) > 50 THEN 'country_too_long' END,
        CASE WHEN length(kyc_status) > 20 THEN 'kyc_status_too_long' END,
        CASE WHEN length(account_tier) > 20 THEN 'account_tier_too_long' END] AS found
    FROM users
    UNION ALL
    SELECT 'wallets', wallet_id, [
        CASE WHEN length(wallet_type) > 20 THEN 'wallet_type_too_long' END, CASE WHEN length(currency) > 10 THEN 'currency_too_long' END,
        CASE WHEN user_id IS NOT NULL AND NOT EXISTS (FROM users u WHERE u.user_id = w.user_id) THEN 'unknown_user' END]
    FROM wallets w
    UNION ALL
    SELECT 'fraud_flags', flag_id, [
        CASE WHEN length(flag_type) > 50 THEN 'flag_type_too_long' END,
        CASE WHEN length(investigation_status) > 20 THEN 'investigation_status_too_long' END,
        CASE WHEN transaction_id IS NOT NULL AND NOT EXISTS (FROM wallet_transactions t WHERE t.transaction_id = f.transaction_id)
             THEN 'unknown_transaction' END]
    FROM fraud_flags f
    UNION ALL
    SELECT 'loan_applications', loan_id, [
        CASE WHEN length(loan_status) > 20 THEN 'loan_status_too_long' END,
        CASE WHEN length(employment_status) > 30 THEN 'employment_status_too_long' END,
        CASE WHEN user_id IS NOT NULL AND NOT EXISTS (FROM users u WHERE u.user_id = l.user_id) THEN 'unknown_user' END]
    FROM loan_applications l)
SELECT table_name, record_id, list_sort([x FOR x IN found IF x IS NOT NULL]) AS violations
FROM checks WHERE list_count(found) > 0
