WITH @feed
SELECT change_date, pid,
       CASE WHEN subscribed THEN
                CASE change_type WHEN 'ADD' THEN '新增收藏歌单：' WHEN 'DEL' THEN '删除收藏歌单：' ELSE '收藏歌单：' END
            ELSE CASE change_type WHEN 'ADD' THEN '新增歌单：' WHEN 'DEL' THEN '删除歌单：' ELSE '歌单：' END
       END
       || CASE WHEN change_type = 'CHG' AND old_name IS DISTINCT FROM new_name
               THEN old_name || '⇒' || chr(9) || new_name ELSE new_name END
       || ' 歌曲+' || CAST(songs_added AS VARCHAR) || '-' || CAST(songs_deleted AS VARCHAR) || ' ' AS label,
       replace('https://music.example.com/playlist?id={id}', '{id}', CAST(pid AS VARCHAR)) AS link
FROM q1
