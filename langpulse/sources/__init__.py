"""Reading and writing: raw tables, exchanged CSV and text formats, report files."""
