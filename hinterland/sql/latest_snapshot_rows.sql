WITH {{latest_full}}
SELECT * FROM latest_full
