-- Every sheet row with its employee id filled down the sheet.
SELECT * FROM ({shared_employee_filled}) f
