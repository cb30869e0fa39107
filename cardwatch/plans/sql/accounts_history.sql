SELECT * FROM ac_versions
