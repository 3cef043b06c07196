SELECT * FROM user_accounts WHERE status = 'active'
