SELECT term_id AS teacher_id, name, false AS also_a_member FROM teacher_list
