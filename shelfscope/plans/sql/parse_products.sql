-- uses: lenient_dump
SELECT file_id, asin, title, salesrank, group_name FROM dump_product
