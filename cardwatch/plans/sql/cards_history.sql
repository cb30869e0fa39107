SELECT * FROM cd_versions
