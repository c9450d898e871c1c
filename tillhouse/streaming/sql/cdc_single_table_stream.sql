SELECT * FROM db_changes WHERE string_split(topic, '.')[2:3] = ['shop', 'base_trademark']
