SELECT * FROM line_faults
UNION ALL
SELECT file_name, line_no, 'repeated_id' FROM good_lines WHERE copy_no > 1
