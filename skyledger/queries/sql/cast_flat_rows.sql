SELECT typed.*, coalesce(array_to_string([f.field FOR f IN unreadable], ','), '') AS unreadable_fields FROM checked
