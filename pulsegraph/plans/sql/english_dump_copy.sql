
SELECT file_name, line FROM dump_lines WHERE substr(hex(line), 1, 6) = '656E20'
