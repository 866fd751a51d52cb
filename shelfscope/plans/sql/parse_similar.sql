-- uses: lenient_dump
SELECT file_id, asin, similar_asin FROM dump_link
