WITH @feed,
b AS (
    SELECT *, CAST(CASE change_type WHEN 'ADD' THEN 0 WHEN 'DEL' THEN 1 ELSE 2 END
                   + CASE WHEN subscribed THEN 3 ELSE 0 END AS INTEGER) AS bucket
    FROM q1
),
nested AS (
    SELECT change_date, pid,
           list({'sid': sid, 'change_type': change_type, 'old_name': old_name, 'new_name': new_name,
                 'old_available': old_available, 'new_available': new_available}
                ORDER BY CASE change_type WHEN 'ADD' THEN 0 WHEN 'DEL' THEN 1 ELSE 2 END, sid) AS items
    FROM items GROUP BY change_date, pid
)
SELECT b.change_date, b.pid,
       CAST(row_number() OVER (PARTITION BY b.change_date ORDER BY bucket, b.pid) AS INTEGER) AS position,
       bucket,
       CASE WHEN subscribed THEN
                CASE change_type WHEN 'ADD' THEN '新增收藏歌单：' WHEN 'DEL' THEN '删除收藏歌单：' ELSE '收藏歌单：' END
            ELSE CASE change_type WHEN 'ADD' THEN '新增歌单：' WHEN 'DEL' THEN '删除歌单：' ELSE '歌单：' END
       END
       || CASE WHEN change_type = 'CHG' AND old_name IS DISTINCT FROM new_name
               THEN old_name || '⇒' || chr(9) || new_name ELSE new_name END
       || ' 歌曲+' || CAST(songs_added AS VARCHAR) || '-' || CAST(songs_deleted AS VARCHAR) || ' ' AS label,
       replace('https://music.example.com/playlist?id={id}', '{id}', CAST(b.pid AS VARCHAR)) AS link,
       coalesce(n.items, []) AS items
FROM b LEFT JOIN nested AS n ON b.pid = n.pid AND b.change_date = n.change_date
