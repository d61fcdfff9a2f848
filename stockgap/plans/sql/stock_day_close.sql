-- uses: place_days
SELECT ddate, similars_code, depts, storage_code, goods_groups, region, morning, evening, closing
FROM place_days
