-- Entries of the ';'-separated signup log: every non-empty piece of every email.
SELECT piece AS email
FROM (SELECT unnest(string_split(email, ';')) AS piece FROM signups WHERE email IS NOT NULL)
WHERE piece <> ''
