SELECT * FROM tm_versions
