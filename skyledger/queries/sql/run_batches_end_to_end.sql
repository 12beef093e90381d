SELECT * EXCLUDE (source) FROM loadable WHERE source = 'landed'
