SELECT * FROM ${split_files} WHERE ends_with(file_name, 'main.csv')
