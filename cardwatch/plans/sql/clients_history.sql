SELECT * FROM cl_versions
