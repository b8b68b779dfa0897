SELECT * FROM teacher_list JOIN name_readings USING (name)
