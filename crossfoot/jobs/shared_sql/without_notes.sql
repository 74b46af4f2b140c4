regexp_replace(regexp_replace(line, '（[^）]*）', '', 'g'), '\([^)]*\)', '', 'g')
