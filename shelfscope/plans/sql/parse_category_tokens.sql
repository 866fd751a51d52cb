-- uses: lenient_dump
SELECT file_id, asin, token FROM dump_token
