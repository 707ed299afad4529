WITH @feed
SELECT 'playlists' AS section,
       to_json({'change_date': strftime(change_date, '%Y-%m-%d'), 'change_type': change_type, 'pid': pid,
                'old_name': old_name, 'new_name': new_name, 'songs_added': songs_added,
                'songs_deleted': songs_deleted, 'subscribed': subscribed})::VARCHAR AS line
FROM q1
UNION ALL
SELECT 'memberships',
       to_json({'change_date': strftime(change_date, '%Y-%m-%d'), 'change_type': change_type, 'sid': sid,
                'pid': pid, 'name': name, 'available': available})::VARCHAR
FROM q2
UNION ALL
SELECT 'songs',
       to_json({'change_date': strftime(change_date, '%Y-%m-%d'), 'change_type': change_type, 'sid': sid,
                'pid': pid, 'old_available': old_available, 'new_available': new_available,
                'old_name': old_name, 'new_name': new_name})::VARCHAR
FROM q3
