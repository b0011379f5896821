-- uses: load_dim_package
SELECT package_id, effective_date, package_key FROM load_dim_package
