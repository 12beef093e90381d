SELECT * EXCLUDE (source) FROM flat WHERE source = 'files'
