-- Commands sent without a logged-in user.
SELECT DISTINCT seq, action, 'unauthenticated' AS reason FROM cart_commands WHERE user_id IS NULL
