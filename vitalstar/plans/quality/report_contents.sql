-- Each raw report's source cells as one value, equal for reports with identical content.
-- uses: raw_cells
SELECT report_id, list(text ORDER BY column_name) AS content FROM raw_cells GROUP BY ALL
