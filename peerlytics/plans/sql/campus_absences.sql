{absences}
