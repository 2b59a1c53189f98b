SELECT log_line FROM fix_log_lines WHERE starts_with(file_name, 'fix.log.')
