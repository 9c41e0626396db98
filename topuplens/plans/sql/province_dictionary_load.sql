SELECT p_code, p_name, line_no FROM dictionary
