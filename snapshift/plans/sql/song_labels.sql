WITH @feed
SELECT change_date, pid, sid,
       CASE change_type WHEN 'ADD' THEN '新增歌曲：' WHEN 'DEL' THEN '删除歌曲：' ELSE '歌曲：' END
       || CASE WHEN change_type = 'CHG' THEN old_name || '⇒' || chr(9) || new_name ELSE new_name END AS label,
       NOT coalesce(CASE WHEN change_type = 'CHG' THEN old_available ELSE new_available END, false)
           AS old_unavailable,
       NOT coalesce(new_available, false) AS new_unavailable,
       replace('https://music.example.com/song?id={id}', '{id}', CAST(sid AS VARCHAR)) AS link
FROM items
