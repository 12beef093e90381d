SELECT * EXCLUDE (source, file_name) FROM flat WHERE source = 'files'
