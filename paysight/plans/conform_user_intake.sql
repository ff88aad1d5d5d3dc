-- Raw forms cast to the declared user types, with the sorted list of failing columns.
WITH f AS (
  SELECT *,
    CASE WHEN regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(registration_date, '%Y-%m-%d') AS DATE) END AS reg,
    CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date_of_birth, '%Y-%m-%d') AS DATE) END AS dob,
    CASE WHEN lower(regexp_replace(is_active, '^\s+|\s+$', '', 'g')) IN ('t', 'true', 'yes', 'y', 'on', '1') THEN TRUE
         WHEN lower(regexp_replace(is_active, '^\s+|\s+$', '', 'g')) IN ('f', 'false', 'no', 'n', 'off', '0') THEN FALSE END AS act
  FROM user_intake
)
SELECT intake_id, received_at, user_id,
  CASE WHEN length(username) <= 100 THEN username END AS username,
  CASE WHEN length(email) <= 150 THEN email END AS email,
  CASE WHEN length(phone_number) <= 20 THEN phone_number END AS phone_number,
  CASE WHEN length(country) <= 50 THEN country END AS country,
  reg AS registration_date,
  CASE WHEN length(kyc_status) <= 20 THEN kyc_status END AS kyc_status,
  CASE WHEN length(account_tier) <= 20 THEN account_tier END AS account_tier,
  dob AS date_of_birth, act AS is_active,
  list_sort(list_filter([
    CASE WHEN length(username) > 100 THEN 'username' END,
    CASE WHEN length(email) > 150 THEN 'email' END,
    CASE WHEN length(phone_number) > 20 THEN 'phone_number' END,
    CASE WHEN length(country) > 50 THEN 'country' END,
    CASE WHEN length(kyc_status) > 20 THEN 'kyc_status' END,
    CASE WHEN length(account_tier) > 20 THEN 'account_tier' END,
    CASE WHEN registration_date IS NOT NULL AND reg IS NULL THEN 'registration_date' END,
    CASE WHEN date_of_birth IS NOT NULL AND dob IS NULL THEN 'date_of_birth' END,
    CASE WHEN is_active IS NOT NULL AND act IS NULL THEN 'is_active' END
  ], lambda x: x IS NOT NULL)) AS invalid_columns
FROM f
