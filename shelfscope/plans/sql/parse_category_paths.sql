-- uses: strict_dump
SELECT file_id, asin, path_no, depth, label, node_id FROM strict_node
