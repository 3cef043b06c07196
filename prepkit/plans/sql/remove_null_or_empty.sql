SELECT * FROM user_accounts WHERE trim(name, ' ') <> ''
