-- Trimmed, lower-cased contact emails matched to lower-cased user emails.
SELECT p.client_email, u.id AS user_id, u.email
FROM (SELECT DISTINCT client_email FROM delivery_orders WHERE client_email IS NOT NULL) p
JOIN users u
  ON lower(regexp_replace(p.client_email, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) = lower(u.email)
