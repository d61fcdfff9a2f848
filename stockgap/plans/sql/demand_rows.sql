-- uses: regional_targets, private_items
SELECT
    ddate,
    region,
    CASE
        WHEN buf_sign = 'DB APT' THEN region || '_АБ'
        WHEN buf_sign IN ('DB', 'Symphony') THEN region
        ELSE 'РС'
    END AS management,
    similars_code,
    i_code,
    1 AS replenishment,
    buffer,
    if(buf_sign = 'DB', 'ДБ', 'Не ДБ') AS sign_db
FROM regional_targets
JOIN private_items USING (similars_code)
