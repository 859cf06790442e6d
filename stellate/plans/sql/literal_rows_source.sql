-- Customer writes plus two literal seed rows.
SELECT nk_number, first_name, last_name, created_by FROM shopper_feed
UNION ALL SELECT 1000000001, 'Orla', 'Venmark', 'seed'
UNION ALL SELECT 1000000002, 'Tibo', 'Sarnek', 'seed'
