SELECT section_no, line_no, line FROM report_lines WHERE origin = 'stored'
