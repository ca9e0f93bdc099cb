SELECT peer FROM ({absences}) a WHERE day BETWEEN DATE '{as_of}' - INTERVAL {days_back} DAY AND DATE '{as_of}'
GROUP BY peer HAVING count(*) > {more_than}
